-- The markup without comments, scripts and styles.
regexp_replace($1, '(?is)<!--.*?-->|<script\b.*?</script>|<style\b.*?</style>', '', 'g')
