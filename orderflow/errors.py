"""Exceptions raised for bad job parameters or inputs that cannot be processed."""

from __future__ import annotations

from orderflow import config


class JobError(ValueError):
    """A job refused its parameters or its input; ``code`` is the error code."""

    code = "JOB_FAILED"

    def __init__(self, message: str):
        super().__init__(f"{self.code}: {message}")


class InvalidFilter(JobError):
    code = config.INVALID_FILTER


class ResourceNotFound(JobError):
    code = config.RESOURCE_NOT_FOUND


class SchemaDrift(JobError):
    code = "SCHEMA_DRIFT"


class TargetExists(JobError):
    code = "TARGET_EXISTS"
