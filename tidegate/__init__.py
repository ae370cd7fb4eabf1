"""Manage edit protection for knowledge base items based on their usage."""

from tidegate.policy import Policy, Restriction

__all__ = ["Policy", "Restriction"]
