-- Rows each monthly incremental run appends: records that arrived after the previous cut, up to its own.
WITH cuts AS (
  SELECT unnest(generate_series(TIMESTAMPTZ '2022-02-01 00:00:00+00', TIMESTAMPTZ '2025-07-01 00:00:00+00', INTERVAL 1 MONTH)) AS runEnd
), runs AS (
  SELECT runEnd, lag(runEnd) OVER (ORDER BY runEnd) AS prev FROM cuts
), inst AS (
  SELECT arrivalTs FROM (SELECT arrivalTs, unnest(installments) AS e FROM originations)
)
SELECT r.runEnd, 'fact_installments' AS tableName,
       (SELECT count(*) FROM inst i WHERE i.arrivalTs <= r.runEnd AND (r.prev IS NULL OR i.arrivalTs > r.prev)) AS noOfRecords
FROM runs r
UNION ALL
SELECT r.runEnd, 'fact_payments',
       (SELECT count(*) FROM loan_payments p WHERE p.arrivalTs <= r.runEnd AND (r.prev IS NULL OR p.arrivalTs > r.prev))
FROM runs r
