"""Sources and sinks: the landing area and bronze loading."""
