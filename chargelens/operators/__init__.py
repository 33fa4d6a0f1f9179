"""DataFrame-to-DataFrame operators.  None of them collects table data to the driver."""
