"""DataFrame operators. Each supports both batch and streaming input unless noted otherwise."""
