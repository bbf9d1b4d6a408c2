"""The load, the quality checks, the reports and the intake, as DataFrame functions."""
