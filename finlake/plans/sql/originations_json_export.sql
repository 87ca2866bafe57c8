-- Valid loan records as the JSON export must return them after reading it back.
SELECT originationId, clientId, registerDate, installments FROM originations WHERE corruptRecord IS NULL
