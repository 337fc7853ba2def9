"""Column expressions: payload codecs and form validation."""

from ciflow.functions.forms import form_error, utf16_length
from ciflow.functions.payloads import (
    decode_builds,
    decode_projects,
    decode_webhooks,
    encode_build,
    encode_project,
    encode_webhook,
    json_document,
)

__all__ = [
    "decode_builds",
    "decode_projects",
    "decode_webhooks",
    "encode_build",
    "encode_project",
    "encode_webhook",
    "form_error",
    "json_document",
    "utf16_length",
]
