"""Operators for preparing training text: archives, language, secrets, URL policy, tokens, copies, shards and search."""

from deskpulse.session import ship_with_tasks

ship_with_tasks(__name__)
