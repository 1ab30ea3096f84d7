"""Generic DataFrame operators, independent of the mission's table schemas."""
