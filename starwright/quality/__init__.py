"""Data quality audits that identify, locate and quantify problems in the sources and stored layers."""
