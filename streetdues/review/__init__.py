"""Select payouts for manual review before payment."""
