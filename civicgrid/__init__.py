"""Spark jobs that index, validate, enrich and anonymise geolocated service requests."""

__version__ = "0.1.0"
