"""Data catalog: table publishing, discovery from files, access control and maintenance."""
