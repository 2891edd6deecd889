"""DataFrame -> DataFrame operators of the billing and receivables engine."""
