"""Payment ledger cleaning and payment history reports."""
