"""File exports for analysts and downstream tools, and the export log."""
