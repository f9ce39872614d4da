"""Report jobs end to end: configuration, planning from the ledger, reading
the planned objects, reporting, publishing and recording."""
