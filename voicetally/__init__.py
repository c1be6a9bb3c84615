"""Build a warehouse and word statistics from the profile pages of cash-transfer recipients."""

from voicetally.session import build_session, configure

__all__ = ["build_session", "configure"]
