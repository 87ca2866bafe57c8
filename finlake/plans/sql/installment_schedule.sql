-- Monthly installment plans of approved loans, the first due on the register date.
SELECT originationId, clientId, registerDate, CAST(n AS INTEGER) AS installmentNumber,
       originationId || '-' || lpad(CAST(n AS VARCHAR), 3, '0') AS installmentId,
       CAST(registerDate + to_months(CAST(n - 1 AS INTEGER)) AS DATE) AS dueDate,
       CAST(installmentValue AS DECIMAL(38,8)) AS installmentValue
FROM (SELECT *, unnest(generate_series(1, term)) AS n FROM loan_terms WHERE term > 0)
