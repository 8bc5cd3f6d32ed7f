"""Windowed statistics over streams of JSON review messages, built on PySpark."""

__version__ = "0.2.0"
