SELECT symbol, prev AS after_sequence, sequence_number AS next_sequence, sequence_number - prev - 1 AS missing
FROM (
  SELECT symbol, sequence_number, lag(sequence_number) OVER (PARTITION BY symbol ORDER BY sequence_number) AS prev
  FROM (SELECT DISTINCT symbol, sequence_number FROM clean_rows WHERE sequence_number IS NOT NULL)
)
WHERE prev IS NOT NULL AND sequence_number - prev > 1
