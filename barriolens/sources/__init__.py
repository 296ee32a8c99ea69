"""Read tables and delivered files, and publish results."""
