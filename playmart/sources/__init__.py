"""Readers and staging loads for the raw inputs."""
