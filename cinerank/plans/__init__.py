"""Jobs composed from the operators: the units a data team schedules."""
