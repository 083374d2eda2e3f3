"""Jobs that wire stored tables to operators."""
