"""DataFrame -> DataFrame transformations of the ledger, the layers and reports."""
