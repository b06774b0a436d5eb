-- key: id
-- Rule violations of each stored run: required fields, then a known status.
SELECT id, violations, len(violations) = 0 AS is_valid FROM (
  SELECT id, list_filter([
    CASE WHEN "timestamp" IS NULL THEN 'missing:timestamp' END,
    CASE WHEN files IS NULL OR regexp_replace(files, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '' THEN 'missing:files' END,
    CASE WHEN mode IS NULL OR regexp_replace(mode, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '' THEN 'missing:mode' END,
    CASE WHEN total_time IS NULL THEN 'missing:total_time' END,
    CASE WHEN result IS NULL OR regexp_replace(result, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '' THEN 'missing:result' END,
    CASE WHEN status IS NOT NULL AND status NOT IN ('success', 'partial', 'error') THEN 'invalid:status' END
  ], lambda x: x IS NOT NULL) AS violations FROM run_history)
