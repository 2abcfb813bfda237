"""Column expressions. All are built-ins that give the same result with ANSI mode on or off."""
