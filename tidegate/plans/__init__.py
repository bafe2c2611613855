"""Physical layouts chosen from data statistics: hot key slicing, salting and broadcasting."""
