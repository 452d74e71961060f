"""Generic DataFrame operators with no film- or weather-specific logic."""
