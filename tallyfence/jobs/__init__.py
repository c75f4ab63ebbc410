"""Jobs that run operators end to end, write their outputs and log their reports."""
