"""Generic DataFrame-to-DataFrame operators of the booking workload."""
