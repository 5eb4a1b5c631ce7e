"""Models fitted to the reviews and the case curves."""
