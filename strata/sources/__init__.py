"""Sources and sinks: the response log, the landing area and the REST source."""
