"""Multi-step jobs composed from the operators, each step reading the previous step's output."""
