"""Models trained on the stored events and invoices."""
