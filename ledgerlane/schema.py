"""Fixed schemas of the inputs and results.  Inputs are never inferred."""

from __future__ import annotations

from pyspark.sql import types as T

# A transfer as it reaches a stream: the sender, the receiver, a whole amount,
# the event time in epoch milliseconds and the time the record arrived.
TRANSFER_STREAM = T.StructType([
    T.StructField("from_account_id", T.StringType(), True),
    T.StructField("to_account_id", T.StringType(), True),
    T.StructField("amount", T.LongType(), True),
    T.StructField("timestamp_ms", T.LongType(), True),
    T.StructField("arrival_time", T.TimestampType(), True),
])

# One line of an exported text file, with its place in the file.
TRANSFER_LINES = T.StructType([
    T.StructField("line_id", T.LongType(), True),
    T.StructField("file_name", T.StringType(), True),
    T.StructField("line_no", T.LongType(), True),
    T.StructField("line", T.StringType(), True),
])

# One line of an uploaded text file; the upload time is the same for a file.
UPLOAD_LINES = T.StructType(TRANSFER_LINES.fields + [
    T.StructField("uploaded_at", T.TimestampType(), True),
])

# A transfer that a branch sent to a stream shared by several branches.
BRANCH_TRANSFERS = T.StructType(TRANSFER_STREAM.fields[:4] + [
    T.StructField("branch_id", T.LongType(), True),
    T.StructField("arrival_time", T.TimestampType(), True),
])

# What a branch announces now and then: it has sent everything up to ``clock_ms``.
BRANCH_CLOCKS = T.StructType([
    T.StructField("branch_id", T.LongType(), True),
    T.StructField("clock_ms", T.LongType(), True),
    T.StructField("arrival_time", T.TimestampType(), True),
])
