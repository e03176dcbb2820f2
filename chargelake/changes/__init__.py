"""Change data capture (CDC) for the register: current state, history and arrival metrics."""
