"""Generic DataFrame -> DataFrame operators that the bank's jobs are composed of."""
