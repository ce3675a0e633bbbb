SELECT symbol, count(*) AS events, min(price) AS min_price, max(price) AS max_price, CAST(sum(volume) AS BIGINT) AS total_volume
FROM clean_rows GROUP BY symbol ORDER BY events DESC, symbol
