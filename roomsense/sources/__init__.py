"""Sources and sinks: named tables, topic transports and the rule file."""
