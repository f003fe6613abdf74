"""DataFrame -> DataFrame operators.  None of them starts a query or collects."""
