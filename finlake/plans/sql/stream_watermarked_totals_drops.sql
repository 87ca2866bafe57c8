-- Loan records registered at or before the watermark of their month of arrival, one second behind.
WITH rows AS (
  SELECT *, date_trunc('month', arrivalTs AT TIME ZONE 'UTC') AS month, CAST(registerDate AS TIMESTAMP) AT TIME ZONE 'UTC' AS event,
         row_number() OVER () AS n
  FROM originations
), marks AS (
  SELECT m.month, max(r.event) - INTERVAL 1 SECOND AS watermark
  FROM (SELECT DISTINCT month FROM rows) m JOIN rows r ON r.month < m.month GROUP BY m.month
), amounts AS (
  SELECT n, CASE WHEN regexp_full_match(translate(e.installmentValue, '０１２３４５６７８９', '0123456789'), '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(translate(e.installmentValue, '０１２３４５６７８９', '0123456789'), E' \t\n\r') AS DECIMAL(38,8)) END AS amount FROM (SELECT n, unnest(installments) AS e FROM rows)
), totals AS (
  SELECT n, sum(amount) AS value FROM amounts GROUP BY n
)
SELECT originationId, clientId, registerDate, arrivalTs, watermark, CAST(value AS DECIMAL(38,8)) AS value
FROM rows JOIN marks USING (month) LEFT JOIN totals USING (n) WHERE event <= watermark
