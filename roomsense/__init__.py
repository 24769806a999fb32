"""Sensor-stream alerting on Spark.

Readings arrive on a topic as JSON records. The jobs decode them, average
temperature and humidity over sliding event-time windows, match the averages
against a table of alert bands, test single readings against fixed limits,
and publish alerts as JSON records to alert topics. Every operator is a
DataFrame transformation that runs the same on batch tables and on
Structured Streaming.
"""
