"""Batch ETL jobs whose steps are ordered so that reruns are safe."""
