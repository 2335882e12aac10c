"""skyledger: Spark batch and streaming analytics for airline booking data.

The package answers the booking report's questions, loads operational tables into
warehouse tables, keeps the flights table current from the status feed and offers
route-network, revenue, quality and streaming jobs.  Every job is a lazy DataFrame
plan built from built-in Spark operators; nothing is collected to the driver.
"""

__version__ = "0.1.0"
