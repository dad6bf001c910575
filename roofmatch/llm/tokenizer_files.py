"""Vocabulary files of trained tokenizers. They are read once and travel with the tasks."""

import hashlib
import os
from dataclasses import dataclass
from pathlib import Path
from typing import Self


@dataclass(frozen=True)
class TokenizerFile:
    """The name and the content of a vocabulary file."""

    name: str
    content: bytes

    @classmethod
    def read(cls, path: str, folder: str | None = None) -> Self:
        """Read a file. A relative path starts at ``folder``, by default ``$TOKENIZER_DIR``."""
        file = Path(folder or os.environ.get("TOKENIZER_DIR", ""), path)
        return cls(file.name, file.read_bytes())

    @property
    def version(self) -> str:
        """A name that changes whenever the vocabulary does."""
        return f"{self.name}@{hashlib.sha256(self.content).hexdigest()[:12]}"
