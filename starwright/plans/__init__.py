"""Pipelines that load source tables through staging and the operational data store (ODS) into the star schema."""
