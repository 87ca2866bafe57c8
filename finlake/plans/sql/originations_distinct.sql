-- Distinct loan id and register date pairs.
SELECT DISTINCT originationId, registerDate FROM originations
