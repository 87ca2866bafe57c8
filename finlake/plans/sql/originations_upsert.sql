-- Current loans: per loan id the record with the latest arrival, and the number of deliveries.
SELECT originationId, r.clientId, r.registerDate, r.installments, r.arrivalTs, versions
FROM (
  SELECT originationId,
         arg_max(struct_pack(clientId, registerDate, installments, arrivalTs), arrivalTs) AS r,
         count(*) AS versions
  FROM originations WHERE originationId IS NOT NULL GROUP BY originationId
)
