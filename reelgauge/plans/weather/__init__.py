"""Daily readings of precipitation (``prcp``) and temperature (``tobs``) from weather stations."""
