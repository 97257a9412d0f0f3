"""Column expressions: bar-time parsing, time-zone handling, null-safe value keys."""
