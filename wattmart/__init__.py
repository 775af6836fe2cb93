"""An electricity and datacenter warehouse on Spark: validated loads, audits and analytics."""

__version__ = "0.2.0"
