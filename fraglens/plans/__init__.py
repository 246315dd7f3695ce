"""The weekly job wired from the operators, and one function per published query."""
