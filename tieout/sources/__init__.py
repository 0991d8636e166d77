"""Reading the input tables, and writing outputs so that a stopped job never leaves half of one."""
