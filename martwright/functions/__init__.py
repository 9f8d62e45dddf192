"""Column expressions. All are independent of the session's time zone and ANSI mode."""
