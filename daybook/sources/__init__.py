"""Sources: listing object stores, reading bar CSV objects by header name,
and the processing ledger."""
