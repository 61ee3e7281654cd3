"""Column functions: JVM-side expressions over URLs, sitemap XML and page HTML."""
