"""Named analyses, dashboard queries and the runnable jobs built from them."""
