"""The student-performance mart: one row per student and course."""
