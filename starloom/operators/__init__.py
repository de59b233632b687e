"""General-purpose DataFrame operators that handle data skew, so no single hot key determines task size."""
