"""PySpark data lake, warehouse loads and sales marts for an online marketplace."""
