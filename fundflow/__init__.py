"""fundflow: award spending analytics on Spark.

Follows money from commitment (obligation) to payment (outlay) or cancellation
(deobligation) across fiscal years, over yearly transaction extracts that may
be re-delivered. See README.md for the jobs and how to run them.
"""
