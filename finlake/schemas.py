"""Declared schemas of landed records and fact tables.

Landed loan and payment records keep money as text; the fact tables hold it as DECIMAL(38,8).
"""

from __future__ import annotations

from pyspark.sql import types as T

INSTALLMENT = T.StructType(
    [
        T.StructField("installmentId", T.StringType()),
        T.StructField("dueDate", T.DateType()),
        T.StructField("installmentValue", T.StringType()),
    ]
)

# A loan record as delivered: one origination with its repayment plan.
ORIGINATION_RECORD = T.StructType(
    [
        T.StructField("originationId", T.StringType()),
        T.StructField("clientId", T.StringType()),
        T.StructField("registerDate", T.DateType()),
        T.StructField("installments", T.ArrayType(INSTALLMENT)),
    ]
)

# A repayment record as delivered.
PAYMENT_RECORD = T.StructType(
    [
        T.StructField("paymentId", T.StringType()),
        T.StructField("installmentId", T.StringType()),
        T.StructField("paymentDate", T.DateType()),
        T.StructField("paymentValue", T.StringType()),
    ]
)

# Landing tables carry the arrival time of each record and the raw text of unparseable ones.
LANDING_COLUMNS = [
    T.StructField("arrivalTs", T.TimestampType()),
    T.StructField("corruptRecord", T.StringType()),
]
ORIGINATIONS_LANDED = T.StructType(ORIGINATION_RECORD.fields + LANDING_COLUMNS)
PAYMENTS_LANDED = T.StructType(PAYMENT_RECORD.fields + LANDING_COLUMNS)

PLAYER_TRANSACTIONS = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("player_id", T.LongType()),
        T.StructField("transaction_date", T.TimestampNTZType()),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("transaction_amount_EUR", T.DecimalType(18, 2)),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

# The load audit: one row per fact-table write.
AUDIT = T.StructType(
    [
        T.StructField("tableName", T.StringType()),
        T.StructField("ingestionTimestamp", T.TimestampType()),
        T.StructField("batchId", T.StringType()),
        T.StructField("noOfRecords", T.LongType()),
        T.StructField("comments", T.StringType()),
    ]
)

FACT_INSTALLMENTS = "fact_installments"
FACT_ORIGINATIONS = "fact_originations"
FACT_PAYMENTS = "fact_payments"
TABLE_AUDIT = "table_audit"
