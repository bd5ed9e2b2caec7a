"""The product dimension, the sales fact table, the monthly category mart and its downstream reports."""
