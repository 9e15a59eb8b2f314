"""Table-level jobs: each reads the project's tables under a root folder and
returns the result DataFrame.  They wire sources to operators and hold no logic
of their own beyond that wiring (and, for the writing jobs, the write protocol).
"""
