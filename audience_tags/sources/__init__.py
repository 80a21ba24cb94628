"""Reading inputs, writing outputs, and small file-system helpers."""
